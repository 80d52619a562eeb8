"""DataFrame operators shared by the jobs. Each handles skew where one key has most of the rows."""
