"""Models passed to jobs as arguments: detectors, text encoders and language models."""
