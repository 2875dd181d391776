"""Column expressions (``Column -> Column``) shared by the jobs."""
