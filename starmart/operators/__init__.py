"""Generic warehouse operators over DataFrames; none knows about rentals."""
