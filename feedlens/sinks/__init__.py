"""Writers for the analysis outputs. Each writer runs as one Spark job per
dataset and returns the data read back from what it wrote."""
