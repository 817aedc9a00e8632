"""The delivery preset and the jobs built from the operators."""
