"""Build labelled ranking features from search logs. `matrix` combines the other modules.

An impression is one item at one position in the results of one search. A search string is the
raw token string of a search, and a keyword search is a search that has one.
"""
