"""Business logic for the referral program, implemented as DataFrame transformations."""
