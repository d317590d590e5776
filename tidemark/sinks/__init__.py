"""Writers. Every replace goes through a staged copy first, so a batch that
fails validation or computation leaves the published table as it was."""
