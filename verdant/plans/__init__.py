"""End-to-end flows that chain operators and write their outputs."""
