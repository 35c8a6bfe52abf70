"""Additional analytics for game balance, players and data quality.

Unless documented otherwise, each function takes the output of `normalise_runs`, counts each record as one run
(including duplicates), and counts each pack or card once per run.
"""
