"""Jobs: the register build, the sector reports and the quality checks."""
