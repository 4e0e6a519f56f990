"""PySpark jobs for school assessment results with small-group suppression.

Publishers suppress a result by omitting its row, so gaps can only be detected against enrollment counts. This package
builds the expected rows, joins the published results to them, and reports weighted rates along with their data
coverage.
"""

__version__ = "0.1.0"
