"""End-to-end jobs from stored input to stored output. Each can be interrupted at any point and safely rerun."""
