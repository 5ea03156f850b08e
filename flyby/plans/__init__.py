"""Close-approach transformations and the batch jobs that persist their results."""
