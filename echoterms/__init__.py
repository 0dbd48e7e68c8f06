"""echoterms: per-author engagement analytics for short social-media posts, on Spark.

For every author it finds the keywords and noun phrases that earn the most reposts
("retweets") and likes ("favourites") per use, over 30-day buckets, 90-day and
365-day periods and all time, and it keeps those rankings up to date as new
captures arrive.

Layout:

- ``functions``: Column expressions (text cleaning, tokenising, folding, time parsing).
- ``operators``: DataFrame-to-DataFrame steps (cleaning, term statistics, roll-ups, ranking).
- ``sources``: readers and writers for raw dumps and result tables.
- ``plans``: runnable queries and jobs over a folder of input tables.
- ``streaming``: the file-stream forms of the incremental jobs.
"""

__version__ = "0.1.0"
