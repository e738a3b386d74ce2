"""PySpark jobs for product analytics and general data analysis.

``plans`` contains the predefined queries and reports. They are built from ``operators`` (DataFrame
transformations), ``functions`` (column expressions), ``models`` (training) and ``sources`` (input and output).
``streaming`` updates some of the same results incrementally as new files arrive.
"""

from tallyworks.session import build_session
from tallyworks.settings import ReportSettings

__all__ = ["ReportSettings", "build_session"]
