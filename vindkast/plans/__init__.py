"""Compositions of operators into the verification analyses, as pure DataFrame functions."""
