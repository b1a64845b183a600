"""Jobs of the order pipeline: cleaning, model, profiling, checks, analyses, marts."""
