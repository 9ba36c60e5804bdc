"""Sales, customer, product and run reports, implemented as DataFrame transformations."""
