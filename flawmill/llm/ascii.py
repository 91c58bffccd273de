"""Case folding that does not depend on a Unicode version or a locale."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
