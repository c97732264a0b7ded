"""End-to-end production jobs, and recovery drills that stop and resume them."""
