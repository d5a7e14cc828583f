"""Fixed patterns used by the quality checks."""

from __future__ import annotations

# Whole value: one or more of A-Z a-z 0-9 . _ % + -, an '@', one or more of
# A-Z a-z 0-9 . -, a dot, and two or more ASCII letters.
EMAIL_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Default for the special-character check: ASCII letters and digits only, at
# least one character.
ALPHANUMERIC_PATTERN = r"\A[A-Za-z0-9]+\z"

ASCII_LETTER_PATTERN = "[A-Za-z]"
ASCII_DIGIT_PATTERN = "[0-9]"
