"""Streaming jobs that keep warehouse tables current and can be stopped and resumed at any time."""
