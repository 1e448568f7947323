"""Live jobs over topic streams, and the arrival-order audit of their output."""
