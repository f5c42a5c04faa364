"""Multi-step pipelines that clean, analyse and publish data from an input folder to an output folder."""
