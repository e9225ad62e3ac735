"""Jobs that prepare text for training language models.

``jobs`` has one function per job, each taking ``(spark, folder)``.
"""

import sys

from tallyloom.runtime import ship_by_value

# Executors then need the libraries used here, but not this package.
ship_by_value(sys.modules[__name__])
