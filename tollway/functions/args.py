"""Normalisation of submitted job arguments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Program names users submit for the three report programs.
EXIT_LANES = "exit_lanes"
SPEEDING = "speeding"
SEGMENT_SPEED = "segment_speed"


def program_name(program: Column | str = "program") -> Column:
    """Program name with leading and trailing spaces, tabs and line breaks
    removed, lower-cased."""
    c = F.col(program) if isinstance(program, str) else program
    return F.lower(F.regexp_replace(c, r"\A[ \t\r\n]+|[ \t\r\n]+\z", ""))
