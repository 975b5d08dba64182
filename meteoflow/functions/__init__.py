"""Column functions: pure ``Column -> Column`` expressions built from Spark's
native functions, so they stay inside whole-stage code generation."""
