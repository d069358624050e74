"""DataFrame -> DataFrame transforms. None of them collects data to the driver; each
works on a batch or a streaming DataFrame alike unless its docstring says otherwise."""
