"""Transform a raw sales export into the 26-column warehouse schema."""
