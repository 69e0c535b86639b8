"""Column expressions. Every function here takes and returns pyspark Columns and
compiles to built-in Spark expressions, so it stays inside whole-stage codegen."""
