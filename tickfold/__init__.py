"""Price ticks to open/high/low/close bars on Spark, over tables and streams."""
