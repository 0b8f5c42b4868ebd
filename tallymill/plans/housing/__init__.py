"""Census housing blocks: profiling and cleaning."""
