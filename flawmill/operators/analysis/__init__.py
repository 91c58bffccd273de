"""Code analysis: verdicts, token attributions and the explanations built on them."""
