"""DataFrame operators: current rows, prompts, inference, judging, reports."""
