"""siteledger: daily web-analytics tables on Spark.

From a raw event log, or from landed responses of a daily reporting API, the
library builds four daily report tables (traffic, events, pages, conversions),
keeps them correct as late data arrives through keyed upserts and rolling
restatement, and derives a one-row-per-day summary with KPI views for a
dashboard.  Everything is expressed with the DataFrame and Structured
Streaming APIs so that Catalyst plans the work.
"""

from siteledger.session import build_session, workspace_dir

__all__ = ["build_session", "workspace_dir"]
