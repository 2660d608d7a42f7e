"""Preparation of text corpora for training language models.

Language identification, near-duplicate removal, source mixing, token counts,
packing, URL rules, web-archive revisits and vector search, each a function of
DataFrames. Code that runs inside tasks is sent with them by value, so
executors need numpy, pandas and pyarrow but not this package.
"""

import sys

from revplan.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])
