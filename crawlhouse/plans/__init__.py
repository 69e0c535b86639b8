"""Jobs. Each public function either transforms DataFrames or, when it takes
``(spark, root)``, reads the named tables under ``root`` and returns the result."""
