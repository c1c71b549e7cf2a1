"""Helpers for inspecting query plans."""

import io
from contextlib import redirect_stdout


def get_explain_output(df, mode="simple"):
    """Return the output of ``DataFrame.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()
