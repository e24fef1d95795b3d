"""Setup and maintenance of the compliance stores."""
