"""School models, reports, checks, estimates and jobs, composed from the operators.

Each package implements its logic as functions that take DataFrames or `Layers`. Its `queries` module runs that logic
on a directory of input tables, and the `.sql` file named after each query specifies what the query returns.
"""
