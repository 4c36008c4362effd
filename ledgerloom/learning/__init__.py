"""Models trained on lake data. Each is fitted up to a cutoff date, can be saved, and is evaluated on later data."""
