"""Individual job steps, exposed for inspecting intermediate results."""
