"""marketfold: Spark jobs that turn a marketplace's raw order files into
checked raw tables, a cleaned staging layer and sales marts."""
