"""The long-running streaming application and its stream pipelines."""
