"""Control snapshots, drift checks and refresh jobs for a Spark warehouse."""

__version__ = "0.1.0"
