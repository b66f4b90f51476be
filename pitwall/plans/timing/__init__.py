"""Race timing analysis based on the checkpoint feed.

One hotlapping session never closes and grows with the feed, so no window here spans all of a race's raw rows.
Each window covers one drive, one timing point of a competitive race, or rows already reduced to one per lap.
Ranks across drivers use the sliced operators in ``pitwall.operators.ordered``.
"""
