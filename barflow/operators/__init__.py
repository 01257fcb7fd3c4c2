"""DataFrame-in, DataFrame-out operators over responses, records and bars."""
