"""Click, order and payment reports, implemented as DataFrame transformations."""
