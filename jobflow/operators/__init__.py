"""Pure DataFrame operators: DataFrames in, a lazy DataFrame out, no I/O."""
