"""The NumPy and Arrow steps that tasks apply to one batch of rows."""
