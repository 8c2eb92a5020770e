"""Column helpers."""

from patentlens.functions.columns import *
