"""DataFrame-to-DataFrame operators of the collect, load, report and model stages."""
