"""Entry points for scheduled batch jobs. Each reads validated inputs, applies operators and writes the result."""
