"""Training, scoring, persistence and evaluation for the scaler and the three detectors.

Models have a small, fixed size and are serialized in task closures. Readings stay on the executors,
where they are processed in Arrow batches with NumPy.
"""
