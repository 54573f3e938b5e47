"""Job tests on small synthetic inputs with hand-computed expected results, covering ties, nulls and boundaries."""
