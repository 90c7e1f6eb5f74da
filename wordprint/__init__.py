"""Profile social-network users by the words they use, on Spark."""

import sys

from pyspark import cloudpickle

from wordprint.session import build_session
from wordprint.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings", "build_session"]

# Pickle the NumPy helpers by value so they are serialized with the tasks that call them and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
