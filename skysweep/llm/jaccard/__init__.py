"""Building blocks for the Jaccard similarity join in ``skysweep.llm.jaccard_join``."""
