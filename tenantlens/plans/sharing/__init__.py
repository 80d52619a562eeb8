"""Customer data sharing and access control for the bank's insurer and wealth manager."""
