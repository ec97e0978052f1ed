"""The recommendation pipeline over text files: its four jobs, the workflows that chain them and the sorted exports."""
