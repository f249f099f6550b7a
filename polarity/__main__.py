"""``python -m polarity``: the job command line."""

from polarity.cli import run

run()
