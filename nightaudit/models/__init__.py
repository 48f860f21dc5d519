"""Statistical models. All data scans run in Spark; only bounded-size parameters are collected to the driver."""
