"""Model-based queries. These have no SQL reference definition and are tested on accuracy instead."""
