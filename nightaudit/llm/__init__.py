"""Prepare text corpora for language model training: filtering, deduplication, scoring, mixing and archiving.

The operators take documents as a DataFrame with integer ``doc_id`` and ``text`` columns. They share these conventions:

- A document is identified by its ``doc_id`` and text together. Null IDs sort last.
- Operators read only the columns they reference. Other columns are ignored, regardless of name.
- Texts are never truncated. Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

from nightaudit.session import register_module_by_value

register_module_by_value(__name__)
