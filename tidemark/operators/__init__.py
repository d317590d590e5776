"""DataFrame-in, DataFrame-out building blocks; column names are arguments
where the operator is not specific to one table."""
