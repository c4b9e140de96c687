"""Feed declarations and the readers that turn batch folders into DataFrames."""
