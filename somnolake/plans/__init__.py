"""The eleven models, from staging to the monthly mart, and the jobs that publish them."""
