from hirehouse.cli import main

raise SystemExit(main())
