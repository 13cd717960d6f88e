"""Models trained on the stored history.

Each job saves its model to a new folder, reloads it from there for scoring, and writes evaluation
metrics alongside it.
"""
